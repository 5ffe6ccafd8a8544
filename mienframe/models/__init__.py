"""Models small enough to broadcast to every task, and their optimizer."""
