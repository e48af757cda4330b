"""The batch jobs. Each is a function of a session and its :data:`~shelfatlas.sources.tables.Inputs`."""
