"""Predictive models trained on the feeds, each backtested on the days after its training period."""
