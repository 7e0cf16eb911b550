"""Team ratings, network analysis, player clustering and forecasts."""
