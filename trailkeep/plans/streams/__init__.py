"""Plans that run the streaming jobs over full tables."""
