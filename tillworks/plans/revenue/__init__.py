"""Revenue reports over the shop's transactions."""
