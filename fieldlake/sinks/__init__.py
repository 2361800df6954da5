"""Writers whose output remains consistent after an interrupted run."""
