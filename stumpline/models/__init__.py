"""Rating, similarity and machine learning models."""
