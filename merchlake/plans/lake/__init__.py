"""Lake layout optimisations that reduce scans and shuffles in downstream jobs, and SQL access to the lake."""
