"""Tables derived from clinical events: observation periods, drug eras and condition eras."""
