"""Follow graph analytics: history, structure, influence and follow recommendations."""
