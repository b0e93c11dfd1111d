"""DataFrame operators: split selection, features, models, metrics, tuning,
corpus analytics and feed ingestion."""
