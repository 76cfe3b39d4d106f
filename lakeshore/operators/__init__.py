"""DataFrame -> DataFrame building blocks of the loaders."""
