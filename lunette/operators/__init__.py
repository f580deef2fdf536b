"""DataFrame -> DataFrame operators of the catalogue, search, vector and monitoring jobs."""
