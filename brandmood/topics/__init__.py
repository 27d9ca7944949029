"""Topic modelling per brand and sentiment: corpus, vocabulary, training, inference and evaluation."""
