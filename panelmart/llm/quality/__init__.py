"""Document quality scoring by perplexity under a word trigram model trained on trusted text."""
