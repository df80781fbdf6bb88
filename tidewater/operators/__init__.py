"""DataFrame -> DataFrame operators; each works on a batch or a stream."""
