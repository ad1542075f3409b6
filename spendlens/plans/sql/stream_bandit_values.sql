SELECT * FROM bandit_observations
