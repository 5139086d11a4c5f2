"""Review text analysis and sentiment classifiers."""
