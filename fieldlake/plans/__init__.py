"""Change plans: the create, update and skip actions that bring a target to its desired state."""
