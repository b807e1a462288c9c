"""Reports on the rental shop's films, actors, rentals and payments."""
