"""Models trained on basket and purchase data."""
