"""Lightweight models, trained on Spark, that predict index rejections and impute missing fields."""
