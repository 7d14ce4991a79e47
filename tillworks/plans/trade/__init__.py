"""Jobs that process wholesale orders, articles, buyers and prices."""
