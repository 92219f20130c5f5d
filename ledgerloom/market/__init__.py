"""Market risk: trading concentration, exposure by holder, and token valuation."""
