"""DataFrame -> DataFrame operators for building and maintaining a warehouse."""
