SELECT * FROM trending_observations
