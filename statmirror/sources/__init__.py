"""Data sources and sinks: input tables, the publisher, the object store and report folders."""
