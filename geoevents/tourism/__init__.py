"""Analytics for tour operators: region recommendations, landmark clusters and trips from given sites."""
