"""Jobs that build and analyse the graph of questions, keywords, topics and users."""
