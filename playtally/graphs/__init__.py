"""Graph analyses of listeners, titles and artists."""
