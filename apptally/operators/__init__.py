"""DataFrame -> DataFrame building blocks of the install statistics jobs."""
