"""Models trained on posts: word vectors, media classifiers, topics and location clusters."""
