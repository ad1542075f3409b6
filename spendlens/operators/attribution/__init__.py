"""Multi-touch attribution: assign credit for customer purchases to ad touchpoints."""
