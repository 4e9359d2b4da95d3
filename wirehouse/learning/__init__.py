"""Models trained on the stored articles: categories, sentiment, tags, topics and named entities."""
