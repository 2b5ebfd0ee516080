"""Sources and sinks: declared-schema readers, writers, publishing, fingerprints."""
