"""Campaign budget allocation: proportional to return, mean-variance, or based on running averages."""
