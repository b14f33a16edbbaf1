"""COVID impact, competition, concentration and spending analyses of the cleaned notices."""
