"""Tree models: MLlib training, a portable format for scoring and explanation, and model artifacts."""
