"""Company name search and name-based matching of related companies."""
