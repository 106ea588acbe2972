"""Object detectors for distributed inference.

A detector maps a list of RGB images (H x W x 3 uint8) to one list of boxes per image,
each box ``(class_id, confidence, x1, y1, x2, y2)``.  Detector objects are built once per
Python worker from a picklable factory, never per frame.
"""

from __future__ import annotations

import numpy as np

PERSON = 0


class MarkerDetector:
    """Reads colour markers instead of running a network: each 8 x 8 cell (from the top-left)
    that is entirely pure red is a person (class 0), entirely pure blue another object
    (class 56).  It gives known answers for checking the pipeline around a real model."""

    channels = "RGB"
    CELL = 8
    MARKERS = {PERSON: (255, 0, 0), 56: (0, 0, 255)}

    def detect(self, images):
        return [self._one(img) for img in images]

    def _one(self, img: np.ndarray):
        c = self.CELL
        h, w = (img.shape[0] // c) * c, (img.shape[1] // c) * c
        if h == 0 or w == 0:
            return []
        cells = img[:h, :w].reshape(h // c, c, w // c, c, 3).transpose(0, 2, 1, 3, 4).reshape(h // c, w // c, c * c, 3)
        boxes = []
        for class_id, colour in self.MARKERS.items():
            hit = np.all(cells == np.array(colour, dtype=np.uint8), axis=(2, 3))
            for gy, gx in zip(*np.nonzero(hit)):
                boxes.append((class_id, 1.0, float(gx * c), float(gy * c), float(gx * c + c), float(gy * c + c)))
        boxes.sort(key=lambda b: (b[3], b[2], b[0]))
        return boxes


class OnnxYoloDetector:
    """A YOLO-style ONNX model (single output of shape 1 x (4 + classes) x N) run with
    onnxruntime: letterbox to ``size``, confidence threshold, class-wise NMS.  Boxes are in the
    image's own pixels.  ``session`` may be given instead of a model file."""

    channels = "RGB"

    def __init__(self, model_path: str | None = None, size: int = 640, conf: float = 0.25, iou: float = 0.7, session=None):
        if session is None:
            import onnxruntime as ort
            session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        self.session = session
        self.input = self.session.get_inputs()[0].name
        self.size, self.conf, self.iou = size, conf, iou

    def _letterbox(self, img):
        h, w = img.shape[:2]
        scale = min(self.size / h, self.size / w)
        nh, nw = max(1, int(round(h * scale))), max(1, int(round(w * scale)))
        ys = (np.arange(nh) / scale).astype(int).clip(0, h - 1)
        xs = (np.arange(nw) / scale).astype(int).clip(0, w - 1)
        canvas = np.full((self.size, self.size, 3), 114, dtype=np.uint8)
        top, left = (self.size - nh) // 2, (self.size - nw) // 2
        canvas[top:top + nh, left:left + nw] = img[ys][:, xs]
        return canvas, scale, left, top

    def detect(self, images):
        if not images:
            return []
        fitted = [self._letterbox(i) for i in images]
        batch = np.stack([canvas for canvas, *_ in fitted]).astype(np.float32).transpose(0, 3, 1, 2) / 255.0
        out = self.session.run(None, {self.input: batch})[0]
        return [self._boxes(o, *place) for o, (_, *place) in zip(out, fitted)]

    def _boxes(self, pred, scale, left, top):
        pred = pred.T
        scores = pred[:, 4:]
        cls = scores.argmax(1)
        conf = scores.max(1)
        keep = conf >= self.conf
        xywh, cls, conf = pred[keep, :4], cls[keep], conf[keep]
        xyxy = np.concatenate([xywh[:, :2] - xywh[:, 2:] / 2, xywh[:, :2] + xywh[:, 2:] / 2], 1)
        xyxy = (xyxy - [left, top, left, top]) / scale
        order = conf.argsort()[::-1]
        chosen = []
        while order.size:
            i = order[0]
            chosen.append(i)
            rest = order[1:]
            same = cls[rest] == cls[i]
            x1 = np.maximum(xyxy[i, 0], xyxy[rest, 0])
            y1 = np.maximum(xyxy[i, 1], xyxy[rest, 1])
            x2 = np.minimum(xyxy[i, 2], xyxy[rest, 2])
            y2 = np.minimum(xyxy[i, 3], xyxy[rest, 3])
            inter = np.clip(x2 - x1, 0, None) * np.clip(y2 - y1, 0, None)
            area = lambda b: (b[..., 2] - b[..., 0]) * (b[..., 3] - b[..., 1])
            iou = inter / (area(xyxy[i]) + area(xyxy[rest]) - inter + 1e-9)
            order = rest[~(same & (iou > self.iou))]
        return [(int(cls[i]), float(conf[i]), *map(float, xyxy[i])) for i in chosen]


def person_count(boxes, class_id: int = PERSON) -> int:
    return sum(1 for b in boxes if b[0] == class_id)
