"""DataFrame -> DataFrame operators of the acquisition pipeline and its analytics."""
