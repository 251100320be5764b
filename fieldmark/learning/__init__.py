"""Training for the hybrid classifiers: tree models on location and date, and a head on image embeddings."""
