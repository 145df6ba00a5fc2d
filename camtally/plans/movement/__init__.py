"""Movement analysis: item dwell time, handoffs between cameras and camera overlap."""
