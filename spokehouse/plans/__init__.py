"""Multi-step jobs that build and refresh the persisted warehouse."""
