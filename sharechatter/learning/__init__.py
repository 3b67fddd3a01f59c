"""Spark MLlib models trained on the collected posts and scores."""
