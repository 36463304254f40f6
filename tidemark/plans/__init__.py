"""Dataset specs, sync dataflows and the analytics jobs built on them."""
