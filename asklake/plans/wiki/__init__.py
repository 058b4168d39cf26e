"""Jobs for Wikipedia pages and the Q&A pairs that a language model generates from them."""
