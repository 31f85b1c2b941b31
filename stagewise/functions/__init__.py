"""Shared column expressions (pure ``Column`` builders, no actions)."""
