"""Models trained on message traffic."""
