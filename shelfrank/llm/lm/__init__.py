"""Document scoring with a small causal self-attention language model trained on the corpus."""
