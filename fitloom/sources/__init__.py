"""Input sources: table schemas, photo files and the license plate alphabet."""
