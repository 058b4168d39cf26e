"""Reddit jobs for historical posts, daily files and file arrival notifications."""
