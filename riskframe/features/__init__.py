"""Feature engineering: row-level features, transformers fitted on the training fold, and the feature pipeline."""
