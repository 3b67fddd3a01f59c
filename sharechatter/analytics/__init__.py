"""Read-only analytics queries over the collected posts and bot scores."""
