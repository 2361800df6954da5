"""Harvest and analyse published occurrence datasets (Darwin Core archives)."""
