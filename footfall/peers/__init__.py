"""Peer analysis based on how visitors navigate between companies."""
