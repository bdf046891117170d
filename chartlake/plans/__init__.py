"""Data models (staging, marts, dimensions and facts) and the answers derived from them."""
