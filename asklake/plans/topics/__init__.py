"""Topic jobs: content and follower statistics, and question classification."""
