"""Jobs for Stack Exchange questions, collected as overlapping paginated snapshots."""
