"""Song and artist graphs: similarity, centrality, entity resolution and community detection."""
