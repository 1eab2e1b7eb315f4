"""Column expressions for sizes, timestamps, paths, config values and YAML or JSON documents."""
