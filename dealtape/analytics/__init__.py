"""Reports on feeds, orders, fills and trades, implemented as DataFrame transformations."""
