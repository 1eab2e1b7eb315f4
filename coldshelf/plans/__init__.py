"""Run configuration: books (archive plans), their manifests and SQL templates, and run options."""
