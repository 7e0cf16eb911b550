"""Reports on matches, players, teams and competitions."""
