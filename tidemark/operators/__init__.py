"""DataFrame operators: day slices, sinks, watermark state and audits."""
