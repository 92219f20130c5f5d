"""User engagement: cohort curves, growth, active users and activation."""
