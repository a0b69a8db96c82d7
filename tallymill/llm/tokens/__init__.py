"""Automaton-based BPE tokenization, token counting, and binary storage of token ids."""
