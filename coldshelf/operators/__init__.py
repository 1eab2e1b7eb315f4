"""Data operations: selecting, archiving, restoring, inspecting and maintaining rows."""
