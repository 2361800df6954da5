"""Jobs for the data portal's packages, resources and web traffic."""
