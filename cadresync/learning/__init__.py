"""Models for imputing missing values and planning employee training, each with evaluation metrics."""
